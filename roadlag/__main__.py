"""Entry point for `python -m roadlag`."""

from roadlag.cli import main

main()
