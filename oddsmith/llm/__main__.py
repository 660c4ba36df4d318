from oddsmith.cli import main
from oddsmith.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
