import sys

from siloscope.cli import main

sys.exit(main())
