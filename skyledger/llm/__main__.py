from skyledger.llm.commands import main

main()
