"""Entry point for ``spark-submit``. Pass the zipped package with ``--py-files``."""

from shelfworth.cli import main

if __name__ == "__main__":
    main()
