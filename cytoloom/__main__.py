from cytoloom.cli import main

main()
