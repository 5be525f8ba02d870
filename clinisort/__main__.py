"""Entry point for ``python -m clinisort``."""

from clinisort.cli import main

if __name__ == "__main__":
    main()
