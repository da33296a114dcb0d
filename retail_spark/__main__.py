import sys

from retail_spark.cli import main

sys.exit(main())
