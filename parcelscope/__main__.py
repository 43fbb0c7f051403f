from parcelscope.cli import main

main()
