"""Entry point for ``python -m listinglake`` and spark-submit."""

import logging
import sys

from listinglake.cli import main

if __name__ == "__main__":
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("listinglake").setLevel(logging.INFO)
    sys.exit(main())
