"""``python -m quayside JOB --data FOLDER --out FOLDER``"""

from quayside.cli import main

if __name__ == "__main__":
    main()
