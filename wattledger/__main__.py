import sys

from wattledger.cli import main

sys.exit(main())
