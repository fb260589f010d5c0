"""``python -m wxlake``: run a batch job from the command line (see ``wxlake.cli``)."""

import sys

from wxlake.cli import main

sys.exit(main())
