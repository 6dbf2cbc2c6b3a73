from ebbwatch.cli import main

main()
