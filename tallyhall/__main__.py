from tallyhall.cli import main

main()
