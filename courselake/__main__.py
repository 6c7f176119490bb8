import sys

from courselake.cli import main

sys.exit(main())
