from cohortkit.cli import main

main()
