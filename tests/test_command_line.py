import pytest
import yaml

from firmario.cli import discover_jobs, main
from firmario.plans.collection import DocumentCollection
from firmario.plans.monthly_refresh import RefreshConfig, run_refresh
from firmario.plans.published_register import PublishedRegister
from firmario.register import REGISTER
from tests.comparison import assert_same_rows
from tests.support import write_files, make_zip


def test_refresh_in_reused_directories_matches_fresh_run(spark, tmp_path):
    def refresh(month, root, files):
        remote_dir = write_files(tmp_path / "remote" / month, files)
        return run_refresh(
            spark,
            RefreshConfig(
                month, remote_dir, f"{tmp_path}/{root}/in", f"{tmp_path}/{root}/out"
            ),
        )

    january = {
        "Empresas0.zip": make_zip("1;OLD"),
        "Empresas1.zip": make_zip("2;GONE"),
        "Socios0.zip": make_zip("1;2;ANA"),
    }
    # The partners shard is deliberately corrupt, and the companies shard is the same size as last month's.
    february = {"Empresas0.zip": make_zip("1;NEW"), "Socios0.zip": b"no archive"}
    refresh("2026-01", "reused", january)
    write_files(
        tmp_path / "reused" / "in" / "2026-02",
        {"Empresas9.zip": make_zip("9;LEFT OVER")},
    )
    assert_same_rows(
        refresh("2026-02", "reused", february), refresh("2026-02", "fresh", february)
    )
    collection = DocumentCollection.open(spark, f"{tmp_path}/reused/out/documents")
    assert collection.documents.select("_id", "razao_social", "socios").collect() == [
        ("1", "NEW", [])
    ]


def test_standard_searches_run_on_refresh_output(spark, tmp_path):
    establishment = dict.fromkeys(REGISTER.tables["estabelecimentos"].column_names, "")
    establishment |= {
        "cnpj_basico": "12345678",
        "cnpj_ordem": "0001",
        "cnpj_dv": "90",
        "situacao_cadastral": "02",
    }
    establishment |= {"uf": "SP", "cnae_fiscal_principal": "6201501"}
    shards = {
        "Empresas0.zip": make_zip("12345678;RESTAURANTE SOL\n99;OFICINA"),
        "Estabelecimentos0.zip": make_zip(";".join(establishment.values())),
        "Socios0.zip": make_zip("12345678;2;ANA SILVA"),
        "Simples.zip": make_zip("12345678;S"),
    }
    remote_dir = write_files(tmp_path / "remote", shards)
    output_dir = tmp_path / "out"
    run_refresh(
        spark,
        RefreshConfig(
            "2026-01",
            remote_dir,
            str(tmp_path / "in"),
            str(output_dir),
            relational=True,
        ),
    )
    jobs = discover_jobs()
    for job in [
        "search_document_words",
        *(name for name in jobs if name.startswith("find_") and "documents" in name),
    ]:
        assert jobs[job](spark, str(output_dir / "documents")).select(
            "_id"
        ).collect() == [("12345678",)]
    index_path = (
        f"{PublishedRegister(spark, str(output_dir / 'relational')).version}/names"
    )
    contacts_df = jobs["fuzzy_company_contacts"](
        spark, str(output_dir / "tables"), "restaurnte", index=index_path
    )
    assert contacts_df.select("cnpj_basico", "cnpj_ordem").collect() == [
        ("12345678", "0001")
    ]


def test_run_command_applies_settings_and_saves_result(spark, tiny_dir, tmp_path):
    output_dir = str(tmp_path / "result")
    main(
        [
            "run",
            "fuzzy_company_contacts",
            tiny_dir,
            "--set",
            "query=restaurante",
            "--set",
            "k=3",
            "--save",
            output_dir,
        ]
    )
    assert sorted(row.place for row in spark.read.parquet(output_dir).collect()) == [
        1,
        2,
        3,
    ]
    with pytest.raises(SystemExit, match="no setting 'colour'"):
        main(["run", "fuzzy_company_contacts", tiny_dir, "--set", "colour=red"])


def test_jobs_command_lists_job_descriptions(capsys):
    main(["jobs"])
    assert (
        "check_head_offices: Companies that do not have exactly one head office."
        in capsys.readouterr().out
    )


def test_archives_are_fetched_consolidated_and_profiled(spark, tmp_path, capsys):
    remote_dir = write_files(
        tmp_path / "remote", {"Paises.zip": make_zip("1;a\n2;b\n")}
    )
    main(["fetch", remote_dir, str(tmp_path / "incoming")])
    main(["consolidate", str(tmp_path / "incoming"), str(tmp_path / "tables")])
    capsys.readouterr()
    main(["profile", str(tmp_path / "tables")])
    assert "|paises|2|2|codigo,descricao|" in capsys.readouterr().out.replace(" ", "")


@pytest.mark.parametrize(
    "command",
    [["consolidate", "--resume", "paises"], ["stream", "--table", "paises", "shards"]],
)
def test_rerun_ingests_new_shards(spark, tmp_path, capsys, command):
    for name in ("Paises0.zip", "Paises1.zip"):
        capsys.readouterr()
        main(
            [
                *command,
                write_files(tmp_path / "incoming", {name: make_zip("1;a")}),
                str(tmp_path / "output"),
            ]
        )
    stdout = capsys.readouterr().out
    assert stdout.count("Paises0.zip") == stdout.count("Paises1.zip") == 1
