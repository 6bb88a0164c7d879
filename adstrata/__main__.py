import sys

from adstrata.cli import main

if __name__ == "__main__":
    sys.exit(main())
