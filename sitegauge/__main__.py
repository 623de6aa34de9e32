"""Entry point for ``python -m sitegauge`` and ``spark-submit``."""

from sitegauge.cli import main

if __name__ == "__main__":
    main()
