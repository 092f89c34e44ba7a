"""Entry point: run with ``python -m tiescape`` or pass this file to spark-submit."""

from tiescape.cli import main

if __name__ == "__main__":
    main()
