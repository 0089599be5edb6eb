"""Command-line entry point. Run ``python -m marketloom --help`` for usage."""

from marketloom.command_line import main

if __name__ == "__main__":
    main()
