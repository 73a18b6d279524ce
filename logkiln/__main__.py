from logkiln.cli import main

main()
