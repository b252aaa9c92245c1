import sys

from haulbook.cli import main

sys.exit(main())
