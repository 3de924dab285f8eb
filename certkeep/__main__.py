import sys

from certkeep.cli import main

sys.exit(main())
