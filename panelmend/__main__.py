"""Entry point for ``python -m panelmend`` and ``spark-submit``."""

from panelmend.cli import main

if __name__ == "__main__":
    main()
