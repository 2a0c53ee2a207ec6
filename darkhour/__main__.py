"""Entry point for ``python -m darkhour`` and for spark-submit."""

from darkhour.cli import main

if __name__ == "__main__":
    main()
