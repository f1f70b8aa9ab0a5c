import sys

from careatlas.cli import main

sys.exit(main())
