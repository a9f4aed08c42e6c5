from placetally.cli import main

main()
