"""CLI entry point for ``python -m threadtone``, also usable as the ``spark-submit`` application file."""

from threadtone.cli import main

if __name__ == "__main__":
    main()
