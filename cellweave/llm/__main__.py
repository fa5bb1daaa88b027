from cellweave.cli import main
from cellweave.llm import reports

main(known={name: getattr(reports, name) for name in reports.__all__})
