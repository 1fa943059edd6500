import sys

from churnloom.cli import main

sys.exit(main())
