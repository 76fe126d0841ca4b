from campanel.cli import main

main()
