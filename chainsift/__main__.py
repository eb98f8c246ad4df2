from chainsift.cli import main

main()
