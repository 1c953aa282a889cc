"""Entry point for ``python -m pulsekeep`` and spark-submit."""

from pulsekeep.cli import main

if __name__ == "__main__":
    main()
