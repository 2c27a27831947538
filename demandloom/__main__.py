from demandloom.cli import main

main()
