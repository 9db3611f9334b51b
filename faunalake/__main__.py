"""Entry point for `python -m faunalake` and for `spark-submit`."""

from faunalake.cli import main

if __name__ == "__main__":
    main()
