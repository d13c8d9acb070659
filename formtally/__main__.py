from formtally.cli import main

main()
