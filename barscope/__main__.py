from barscope.cli import main

main()
