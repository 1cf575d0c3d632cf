"""Entry point for `python -m kinscope JOB DATA_DIR` and for spark-submit."""

from kinscope.cli import main

if __name__ == "__main__":
    main()
