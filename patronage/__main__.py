"""Entry point for `python -m patronage` and for `spark-submit`."""

from patronage.cli import run

if __name__ == "__main__":
    run()
