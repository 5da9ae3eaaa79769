import sys

from tillquant.cli import main

sys.exit(main())
