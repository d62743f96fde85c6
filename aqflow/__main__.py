"""``python -m aqflow <mode> ...``: see ``aqflow.cli``."""

from aqflow.cli import main

main()
