import sys

from plumeline.cli import main

sys.exit(main())
