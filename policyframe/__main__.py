"""CLI entry point for ``python -m policyframe`` and ``spark-submit policyframe/__main__.py``."""

from policyframe.cli import main

if __name__ == "__main__":
    main()
