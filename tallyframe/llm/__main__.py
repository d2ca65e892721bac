from tallyframe.llm.cli import main

main()
