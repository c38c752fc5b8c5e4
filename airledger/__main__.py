from airledger.cli import main

raise SystemExit(main())
