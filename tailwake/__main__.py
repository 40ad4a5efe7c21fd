from tailwake.cli import main

main()
