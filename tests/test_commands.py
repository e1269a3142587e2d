"""The commands that the README shows, over the tables with odd rows."""

import os
import re
import shlex
import subprocess
import sys

import pyspark
import pytest

from barscope.cli import main

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
with open(os.path.join(ROOT, "README.md"), encoding="utf-8") as f:
    COMMANDS = re.findall(r"^spark-submit .*", f.read(), re.M)


def filled_in(command, data_dir, out):
    return shlex.split(command.replace("/data/raw", os.path.join(data_dir, "odd")).replace("/data/", f"{out}/"))


def test_first_command_can_be_submitted(data_dir, tmp_out):
    _, *arguments = filled_in(COMMANDS[0], data_dir, tmp_out)
    submit = os.path.join(os.path.dirname(pyspark.__file__), "bin", "spark-submit")
    options = ["--master", "local[2]", "--conf", "spark.ui.enabled=false", "--conf", f"spark.pyspark.python={sys.executable}"]
    done = subprocess.run([submit, *options, *arguments], cwd=ROOT, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-3000:]
    assert f"written under {tmp_out}" in done.stdout


@pytest.mark.parametrize("command", COMMANDS[1:], ids=lambda c: c.split("screen.py ")[1].split()[0])
def test_command_writes_its_output(spark, data_dir, tmp_out, command):
    arguments = filled_in(command, data_dir, tmp_out)
    main(arguments[arguments.index("screen.py") + 1 :])
    assert os.listdir(arguments[arguments.index("--out") + 1])
