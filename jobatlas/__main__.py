"""Entry point for `python -m jobatlas` and for `spark-submit`."""

from jobatlas.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
