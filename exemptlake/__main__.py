"""Entry point for ``python -m exemptlake`` and ``spark-submit``."""

from exemptlake.cli import main

if __name__ == "__main__":
    main()
