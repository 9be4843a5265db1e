from casetally.cli import main

main()
