from climalake.cli import main

raise SystemExit(main())
