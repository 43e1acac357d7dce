import sys

from farelake.cli import main

sys.exit(main())
