"""Entry point for `python -m docvec` and `spark-submit docvec/__main__.py`."""

from docvec.cli import main

if __name__ == "__main__":
    main()
