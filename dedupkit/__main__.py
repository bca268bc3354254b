import sys

from dedupkit.cli import main

sys.exit(main())
