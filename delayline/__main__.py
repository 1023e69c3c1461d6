"""Entry point for ``python -m delayline`` and ``spark-submit``."""

from delayline.cli import main

if __name__ == "__main__":
    main()
