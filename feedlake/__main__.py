from feedlake.cli import main

main()
