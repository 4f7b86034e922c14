from tabulark.cli import main

raise SystemExit(main())
