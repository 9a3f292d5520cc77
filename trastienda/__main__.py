import sys

from trastienda.cli import main

sys.exit(main())
