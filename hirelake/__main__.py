"""Run an action: ``python -m hirelake LOAD|BACKUP|RESTORE|REPORT --location ...``."""

import sys

from hirelake.cli import main

sys.exit(main())
