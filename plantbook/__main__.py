import sys

from plantbook.cli import main

sys.exit(main())
