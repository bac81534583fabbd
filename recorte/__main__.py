"""Entry point for the command-line interface."""

from recorte.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
