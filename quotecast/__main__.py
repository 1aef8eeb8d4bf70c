"""Entry point for `python -m quotecast` and `spark-submit`."""

from quotecast.cli import main

if __name__ == "__main__":
    main()
