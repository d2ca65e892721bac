from tallyframe.cli import main

main()
