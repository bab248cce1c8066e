import sys

from lifelens.cli import main

sys.exit(main())
