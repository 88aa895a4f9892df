"""The entry point for `python -m yearline` and for `spark-submit`."""

from yearline.cli import main

if __name__ == "__main__":
    main()
