import sys

from cablake.cli import main

sys.exit(main())
