"""Entry point for ``python -m imageframe`` and for ``spark-submit``."""

from imageframe.cli import main

if __name__ == "__main__":
    main()
