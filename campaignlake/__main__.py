from campaignlake.cli import main

main()
