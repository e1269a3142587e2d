"""Daily screens and other jobs of the library, to be handed to spark-submit."""

from barscope.cli import main

if __name__ == "__main__":
    main()
